"""Entry points for supply-chain jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from tillfare.plans.supply_chain import facts, replenishment, reports, scorecards
from tillfare.plans.supply_chain.facts import Wholesaler
from tillfare.sources.catalog import PREVIEW_SCHEMA
from tillfare.sources.scratch import Workspace, checkpoint
from tillfare.sources.store import Store
from tillfare.sources.tables import read_table


def supply_chain_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products, suppliers and logistics on profitability, quality and delivery."""
    table_names = ("lineitem", "orders", "part", "supplier")
    return scorecards.build_line_item_scorecards(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def shipment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the wholesaler's shipments, then write and publish the fact table."""
    return facts.load_facts(
        Wholesaler.from_folder(spark, data_dir),
        Store.scratch(spark, "facts"),
        PREVIEW_SCHEMA,
    )


def shipment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, financial, quality and delivery KPIs overall and by month, product type and ship mode."""
    with Workspace(spark) as workspace:
        materialized_facts = workspace.materialize(
            facts.shipment_facts(Wholesaler.from_folder(spark, data_dir))
        )
        return checkpoint(reports.compute_kpis(materialized_facts))


def shipment_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the wholesaler's products, suppliers and carriers against its targets."""
    source = Wholesaler.from_folder(spark, data_dir)
    return scorecards.shipment_scorecards(
        facts.shipment_facts(source), source.products, source.suppliers
    )


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product by revenue contribution (ABC) and demand variability (XYZ)."""
    source = Wholesaler.from_folder(spark, data_dir)
    return reports.product_segments(facts.shipment_facts(source), source.products)


def scenario_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the last 90 days under four inventory policies, write the results and return per-product outcomes."""
    source = Wholesaler.from_folder(spark, data_dir)
    return replenishment.run_scenario_job(source, Store.scratch(spark, "replenishment"))
