"""DuckDB SQL equivalents of the report queries."""

MONTHLY_OVERVIEW = """
SELECT strftime(delivery_date, '%Y_%m') AS report_name,
       row_number() OVER (PARTITION BY report_name ORDER BY doc_number, id) AS position,
       doc_number, doc_date, company, site, quantity, delivery_date, plate
FROM deliveries
"""

TRIP_LOG = """
SELECT year(doc_date)::INT AS year, plate,
       row_number() OVER (PARTITION BY year, plate ORDER BY delivery_date, site) AS trip_no,
       delivery_date, site, plate IN (SELECT plate FROM fleet) AS in_fleet
FROM deliveries
"""

TRIP_SUMMARY = f"""
WITH trips AS (
    FROM ({TRIP_LOG})
    JOIN (SELECT plate, row_number() OVER (ORDER BY priority, plate) AS place FROM fleet)
        USING (plate))
SELECT year, trip_no, a.delivery_date AS date_a, a.site AS site_a, NULL::VARCHAR AS spacer,
       b.site AS site_b, b.delivery_date AS date_b
FROM (FROM trips WHERE place = 1) a FULL JOIN (FROM trips WHERE place = 2) b USING (year, trip_no)
"""

MONTHLY_WORKBOOK_CONTENTS = """
SELECT strftime(delivery_date, '%Y_%m.xlsx') AS file_name, count(*) AS detail_rows,
       min(doc_number) AS first_number, max(doc_number) AS last_number,
       sum(quantity)::BIGINT AS total_quantity,
       day(last_day(min(delivery_date)))::INT AS calendar_days
FROM deliveries GROUP BY 1
"""

TRIP_WORKBOOK_CONTENTS = f"""
SELECT year || '_TRIPS.xlsx' AS file_name, count(*) AS trip_rows,
       count(date_a) AS trips_a, count(date_b) AS trips_b,
       least(min(date_a), min(date_b)) AS first_date,
       greatest(max(date_a), max(date_b)) AS last_date
FROM ({TRIP_SUMMARY}) GROUP BY year
"""

CURRENT_REPORT_CONTENTS = f"""
SELECT strftime(delivery_date, '%Y_%m.xlsx') AS file_name, 'overview' AS report,
       count(*) AS data_rows, min(delivery_date) AS first_date, max(delivery_date) AS last_date
FROM deliveries
WHERE file_name = (SELECT strftime(max(doc_date), '%Y_%m.xlsx') FROM deliveries)
GROUP BY 1
UNION ALL
SELECT file_name, 'trips', trip_rows, first_date, last_date FROM ({TRIP_WORKBOOK_CONTENTS})
WHERE file_name = (SELECT strftime(max(doc_date), '%Y_TRIPS.xlsx') FROM deliveries)
"""

VEHICLE_EXPORT = """
SELECT plate, row_number() OVER (PARTITION BY plate ORDER BY delivery_date, id) AS position,
       doc_number, company, quantity, delivery_date, driver,
       date_trunc('second', recorded_at) AS recorded_at
FROM deliveries
"""

_CALENDAR = """(
    SELECT unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS delivery_date
    FROM (SELECT DISTINCT date_trunc('month', delivery_date) AS month FROM deliveries))"""

DAILY_TOTALS = f"""
SELECT delivery_date, file_name, notes, quantity, litres, kilograms, thousandths / 1000 AS amount,
       incomplete, (sum(quantity) OVER month)::BIGINT AS quantity_to_date,
       (sum(litres) OVER month)::BIGINT AS litres_to_date,
       sum(thousandths) OVER month / 1000 AS amount_to_date
FROM (
    SELECT delivery_date, strftime(delivery_date, '%Y_%m.xlsx') AS file_name, count(id) AS notes,
           sum(coalesce(quantity, 0))::BIGINT AS quantity,
           sum(if(unit = 'L', quantity, 0))::BIGINT AS litres,
           sum(if(unit = 'KG', quantity, 0))::BIGINT AS kilograms,
           sum(coalesce(quantity::BIGINT * unit_price, 0)) AS thousandths,
           count(id) - count(unit_price) FILTER (unit IN ('L', 'KG')) AS incomplete
    FROM {_CALENDAR} LEFT JOIN deliveries USING (delivery_date)
    LEFT JOIN delivery_prices ON id = delivery_id
    GROUP BY delivery_date)
WINDOW month AS (PARTITION BY file_name ORDER BY delivery_date)
"""

DAILY_VEHICLE_SHEET = f"""
SELECT delivery_date, vehicle, count(id) AS trips, coalesce(sum(load), 0)::BIGINT AS quantity,
       (sum(quantity) OVER (PARTITION BY vehicle, last_day(delivery_date) ORDER BY delivery_date)
       )::BIGINT AS month_to_date
FROM (FROM {_CALENDAR}, (SELECT plate AS vehicle FROM fleet UNION SELECT 'OTHER'))
LEFT JOIN (SELECT id, delivery_date, quantity AS load,
                  if(plate IN (SELECT plate FROM fleet), plate, 'OTHER') AS vehicle
           FROM deliveries) USING (delivery_date, vehicle)
GROUP BY delivery_date, vehicle
"""

AFFECTED_MONTHS = """
SELECT recorded_at::DATE AS run_date, year(doc_date)::INT AS year, month(doc_date)::INT AS month,
       count(*) AS deliveries,
       count(*) FILTER (last_day(doc_date) <> last_day(delivery_date)) AS delivered_elsewhere
FROM deliveries GROUP BY ALL
"""
