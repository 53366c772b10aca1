"""DuckDB SQL for the exact customer queries. Estimates and models have no single correct result."""

CUSTOMER_VOLUMES = """
SELECT ['site', 'company', NULL, 'year'][grouping(company, site) + 1] AS level, year, company, site,
       count(*) AS deliveries, sum(quantity)::BIGINT AS total_quantity,
       min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM (SELECT *, year(delivery_date)::INT AS year FROM deliveries)
GROUP BY year, ROLLUP (company, site)
"""

CUSTOMER_STATEMENTS = """
SELECT id, company, year(delivery_date)::INT AS year, row_number() OVER lines AS line_no,
       delivery_date, quantity, (sum(quantity) OVER lines)::BIGINT AS year_to_date,
       (delivery_date - lag(delivery_date) OVER lines)::INT AS days_since_previous
FROM deliveries
WINDOW lines AS (PARTITION BY company, year(delivery_date) ORDER BY delivery_date, doc_number, id)
"""

RECORDING_DELAY = """
SELECT month_start, len(days) AS deliveries,
       days[(len(days) + 1) // 2] AS median_days, days[(95 * len(days) + 99) // 100] AS p95_days,
       days[-1] AS max_days, len([d FOR d IN days IF d > 30]) AS over_30_days
FROM (SELECT date_trunc('month', delivery_date)::DATE AS month_start,
             list_sort(list((recorded_at::DATE - delivery_date)::INT)) AS days
      FROM deliveries GROUP BY 1)
"""
