-- uses: demand_forecast, latest_ratios, history_factors
-- The capacity formulas for three kinds of trial: the planner's runs, past years, and one lever at a time.
WITH trials AS (
    SELECT DISTINCT 'run' AS kind, run_id AS trial, NULL AS lever FROM run_factors
    UNION ALL SELECT DISTINCT 'year', run_year, NULL FROM history_factors
    UNION ALL SELECT 'lever', NULL, unnest(['none', 'demand_change', 'active_vehicle_change', 'driver_supply_change',
        'trip_time_change', 'productivity_change', 'shared_trip_change', 'emission_factor_change'])
),
cases AS (
    SELECT scenario, kind, trial, lever,
           1 + IF(lever <> 'demand_change', 0, demand_change) AS more_demand,
           1 + IF(lever <> 'active_vehicle_change', 0, active_vehicle_change) AS more_vehicles,
           1 + IF(lever <> 'driver_supply_change', 0, driver_supply_change) AS more_drivers,
           1 + IF(lever <> 'trip_time_change', 0, trip_time_change) AS more_time,
           1 + IF(lever <> 'productivity_change', 0, productivity_change) AS more_output,
           1 + IF(lever <> 'shared_trip_change', 0, shared_trip_change) AS more_sharing,
           1 + IF(lever <> 'emission_factor_change', 0, emission_factor_change) AS more_emissions
    FROM (SELECT *, unnest((SELECT list(trials) FROM trials), recursive := true) FROM mobility_policies)
),
inputs AS (
    SELECT planned.*,
           coalesce(IF(isnan(run.demand_factor), NULL, run.demand_factor), past.demand_factor, 1) AS f_demand,
           coalesce(IF(isnan(run.vehicle_factor), NULL, run.vehicle_factor), past.vehicle_factor, 1) AS f_vehicles,
           coalesce(IF(isnan(run.driver_factor), NULL, run.driver_factor), past.driver_factor, 1) AS f_drivers,
           coalesce(IF(isnan(run.minutes_factor), NULL, run.minutes_factor), past.minutes_factor, 1) AS f_minutes
    FROM (SELECT *, unnest((SELECT list(cases) FROM cases), recursive := true)
          FROM demand_forecast JOIN latest_ratios USING (license_class)) AS planned
    LEFT JOIN run_factors AS run ON run.run_id = IF(kind = 'run', trial, NULL) AND run.month_of_year = month(month_year)
    LEFT JOIN history_factors AS past
        ON past.run_year = IF(kind = 'year', trial, NULL) AND past.month_of_year = month(month_year)
       AND past.license_class = planned.license_class
),
supply AS (
    SELECT *, greatest(0, base_trips_per_day * more_demand * f_demand) AS demand_trips_per_day,
           greatest(1, last_vehicles * more_vehicles * f_vehicles) AS active_vehicles_per_day,
           greatest(1, last_drivers * more_drivers * f_drivers) AS drivers,
           greatest(1, last_minutes * more_time * f_minutes) AS avg_minutes_per_trip,
           active_vehicles_per_day * trips_per_active_vehicle * last_minutes / avg_minutes_per_trip * more_output
               * least(greatest(drivers / greatest(last_drivers, 1), 0.45), 1.1) AS capacity,
           least(demand_trips_per_day, greatest(capacity, 0)) AS served
    FROM inputs
)
SELECT scenario, kind, trial, lever, month_year, license_class,
       demand_trips_per_day, active_vehicles_per_day, drivers, avg_minutes_per_trip,
       served AS served_trips_per_day,
       demand_trips_per_day - served AS unmet_trips_per_day,
       100 * served / greatest(demand_trips_per_day, 1) AS service_rate_pct,
       demand_trips_per_day / greatest(capacity, 1) AS capacity_pressure,
       least(served, served * shared_fraction * more_sharing) AS shared_trips_per_day,
       served * fare_per_trip AS farebox_per_day_covered,
       active_vehicles_per_day * last_hours * more_emissions * (1 - 0.25 * shared_trips_per_day / greatest(served, 1))
           AS emissions_index
FROM supply
