-- uses: planning_reports
SELECT *, row_number() OVER (PARTITION BY license_class ORDER BY month_year) - 1 AS x
FROM (SELECT * FROM planning_reports
      QUALIFY row_number() OVER (PARTITION BY license_class ORDER BY month_year DESC) <= 36)
