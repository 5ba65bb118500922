"""DuckDB reference SQL for the queries whose results can be stated exactly.

Each constant is a complete query over the landed tables registered as views
under their names; tests run it in DuckDB and compare with the Spark job.
Rounding is half-even after scaling (``round_even(x * 10^d, 0) / 10^d``),
divisions by zero give NULL, and text is parsed with the same shape rules as
``gridhouse.functions.parsing``.
"""


def _num(col: str) -> str:
    # Decimal text with an optional sign; anything else (empty, n/a, NaN, '-') is NULL.
    return (
        f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({col} AS DOUBLE) END"
    )


def _hour(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H') END"
    )


def _report_ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime(replace({col}, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END"
    )


def _file_date(col: str) -> str:
    return f"CAST(try_strptime(regexp_extract({col}, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE)"


def _xsum(expr: str) -> str:
    # Exact (order-independent) sum, as in gridhouse.functions.numeric.exact_sum.
    return f"CAST(sum(CAST({expr} AS DECIMAL(38,6))) AS DOUBLE)"


def _xmean(expr: str) -> str:
    return f"({_xsum(expr)} / nullif(CAST(count({expr}) AS DOUBLE), 0))"


def _r(expr: str, places: int) -> str:
    scale = 10**places
    return f"(round_even(({expr}) * {scale}.0, 0) / {scale}.0)"


SILVER_ENERGY = f"""
WITH r AS (
  SELECT {_hour('eia_period')} AS ts, facility_id, eia_region AS source_region,
         eia_respondent AS eia_region_code, {_num('eia_value')} AS v,
         TRY_CAST(_ingestion_timestamp AS TIMESTAMP) AS ing, _batch_id, ingest_seq
  FROM grid_readings WHERE eia_type = 'D'
), m AS (
  SELECT facility_id, CAST(ts AS DATE) AS d, {_xmean('v')} AS m FROM r GROUP BY 1, 2
), ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY ts, facility_id, source_region
                                 ORDER BY ing DESC NULLS LAST, ingest_seq ASC) AS rn
  FROM r
)
SELECT k.ts AS measurement_timestamp, k.facility_id, k.source_region, k.eia_region_code,
       k.v AS energy_demand_mwh, CAST(k.ts AS DATE) AS measurement_date,
       CAST(year(k.ts) AS INTEGER) AS measurement_year, CAST(month(k.ts) AS INTEGER) AS measurement_month,
       CAST(day(k.ts) AS INTEGER) AS measurement_day, CAST(hour(k.ts) AS INTEGER) AS measurement_hour,
       dayname(k.ts) AS day_of_week, isodow(k.ts) >= 6 AS is_weekend,
       hour(k.ts) BETWEEN 9 AND 18 AS is_peak_hour,
       s.metro AS facility_metro, s.facility_region,
       CASE WHEN k.v < 5000 THEN 'low' WHEN k.v <= 15000 THEN 'medium' ELSE 'high' END AS demand_tier,
       CASE WHEN m.m <> 0 THEN {_r('(k.v - m.m) / m.m * 100', 2)} END AS demand_vs_daily_avg,
       k.ing AS bronze_ingestion_timestamp, k._batch_id AS bronze_batch_id, k.ingest_seq
FROM ranked k
JOIN sites s ON s.facility_id = k.facility_id
LEFT JOIN m ON m.facility_id = k.facility_id AND m.d = CAST(k.ts AS DATE)
WHERE k.rn = 1 AND k.ts IS NOT NULL AND k.v IS NOT NULL AND k.v >= 0
"""

FACILITY_ENERGY_KPIS = f"""
WITH silver AS ({SILVER_ENERGY}), d AS (
  SELECT facility_id, facility_metro, facility_region, measurement_date,
         {_xsum('energy_demand_mwh')} AS total_energy_mwh, {_xmean('energy_demand_mwh')} AS avg_hourly_demand_mwh,
         max(energy_demand_mwh) AS peak_demand_mwh, min(energy_demand_mwh) AS min_demand_mwh,
         stddev_samp(energy_demand_mwh) AS demand_std_dev, CAST(count(energy_demand_mwh) AS BIGINT) AS data_points,
         CAST(count(*) FILTER (WHERE is_peak_hour) AS BIGINT) AS peak_hour_count,
         CAST(count(*) FILTER (WHERE is_weekend) AS BIGINT) AS weekend_hour_count,
         CAST(count(*) FILTER (WHERE demand_tier = 'high') AS BIGINT) AS high_demand_hour_count
  FROM silver GROUP BY 1, 2, 3, 4
)
SELECT *, {_r('peak_demand_mwh / nullif(avg_hourly_demand_mwh, 0)', 3)} AS peak_to_avg_ratio,
       {_r('demand_std_dev / nullif(avg_hourly_demand_mwh, 0)', 3)} AS demand_volatility,
       {_r('data_points / 24.0 * 100', 1)} AS data_completeness_pct
FROM d
"""

REGIONAL_PERFORMANCE = f"""
WITH k AS ({FACILITY_ENERGY_KPIS}), r AS (
  SELECT facility_region, measurement_date, {_xsum('total_energy_mwh')} AS total_regional_energy_mwh,
         avg(avg_hourly_demand_mwh) AS avg_facility_demand_mwh, max(peak_demand_mwh) AS peak_facility_demand_mwh,
         CAST(count(DISTINCT facility_id) AS BIGINT) AS facility_count,
         {_xmean('peak_to_avg_ratio')} AS avg_peak_to_avg_ratio, {_xmean('data_completeness_pct')} AS avg_data_completeness_pct
  FROM k GROUP BY 1, 2
), c AS (
  SELECT *, {_r('total_regional_energy_mwh * 1000.0 * 0.08', 2)} AS estimated_daily_cost_usd FROM r
)
SELECT *, {_r('estimated_daily_cost_usd / nullif(facility_count, 0)', 2)} AS cost_per_facility_usd FROM c
"""

SILVER_CAPACITY = f"""
WITH p AS (
  SELECT facility_id, {_report_ts('report_timestamp')} AS report_timestamp, rack_type, report_hour,
         total_rack_units, occupied_rack_units, {_num('server_utilization_pct')} AS server_utilization_pct,
         cooling_temp_celsius, {_num('cooling_efficiency_pue')} AS cooling_efficiency_pue,
         active_servers, failed_servers, maintenance_servers,
         {_num('network_throughput_gbps')} AS network_throughput_gbps, network_utilization_pct,
         {_r('CAST(active_servers AS DOUBLE) / nullif(CAST(active_servers + failed_servers + maintenance_servers AS DOUBLE), 0) * 100.0', 2)} AS availability_pct,
         ingest_seq, source_file, {_file_date('source_file')} AS file_day
  FROM capacity_reports
), ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY facility_id, report_timestamp, rack_type
                                 ORDER BY file_day DESC NULLS LAST, ingest_seq ASC) AS rn
  FROM p
)
SELECT k.facility_id, k.report_timestamp, k.rack_type, k.report_hour, k.total_rack_units, k.occupied_rack_units,
       k.server_utilization_pct, k.cooling_temp_celsius, k.cooling_efficiency_pue, k.active_servers,
       k.failed_servers, k.maintenance_servers, k.network_throughput_gbps, k.network_utilization_pct,
       k.availability_pct,
       coalesce(k.server_utilization_pct > 80, false) AS is_high_utilization,
       coalesce(k.cooling_temp_celsius > 25, false) AS is_cooling_alert,
       coalesce(k.cooling_efficiency_pue < 1.5, false) AS is_pue_efficient,
       s.metro AS facility_metro, s.facility_region, k.ingest_seq, k.source_file
FROM ranked k LEFT JOIN sites s ON s.facility_id = k.facility_id
WHERE k.rn = 1 AND k.facility_id IS NOT NULL AND k.report_timestamp IS NOT NULL
  AND k.server_utilization_pct IS NOT NULL
"""

CAPACITY_SUMMARY = f"""
WITH silver AS ({SILVER_CAPACITY}), d AS (
  SELECT facility_id, facility_metro, CAST(report_timestamp AS DATE) AS report_date,
         {_xmean('server_utilization_pct')} AS avg_server_utilization_pct, max(server_utilization_pct) AS max_server_utilization_pct,
         {_xmean('cooling_temp_celsius')} AS avg_cooling_temp_celsius, max(cooling_temp_celsius) AS max_cooling_temp_celsius,
         {_xmean('cooling_efficiency_pue')} AS avg_pue, {_xmean('network_throughput_gbps')} AS avg_network_throughput_gbps,
         max(network_throughput_gbps) AS peak_network_throughput_gbps,
         max(active_servers) AS total_active_servers, max(failed_servers) AS total_failed_servers,
         {_xmean('availability_pct')} AS avg_availability_pct,
         CAST(count(*) FILTER (WHERE is_high_utilization) AS BIGINT) AS high_utilization_hours,
         CAST(count(*) FILTER (WHERE is_cooling_alert) AS BIGINT) AS cooling_alert_hours,
         CAST(count(*) FILTER (WHERE is_pue_efficient) AS BIGINT) AS pue_efficient_hours
  FROM silver WHERE facility_metro IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN avg_availability_pct IS NULL THEN 'unknown' WHEN avg_availability_pct >= 99.9 THEN 'platinum'
               WHEN avg_availability_pct >= 99.0 THEN 'gold' ELSE 'at_risk' END AS sla_tier
FROM d
"""

ML_FEATURES = f"""
WITH k AS ({FACILITY_ENERGY_KPIS}), c AS ({CAPACITY_SUMMARY}), j AS (
  SELECT k.facility_id, k.measurement_date AS date, k.total_energy_mwh, k.avg_hourly_demand_mwh, k.peak_demand_mwh,
         k.peak_to_avg_ratio, k.demand_volatility, k.high_demand_hour_count, k.peak_hour_count, k.weekend_hour_count,
         c.avg_server_utilization_pct, c.avg_pue, c.avg_network_throughput_gbps, c.avg_availability_pct,
         c.high_utilization_hours, c.cooling_alert_hours
  FROM k LEFT JOIN c ON c.facility_id = k.facility_id AND c.report_date = k.measurement_date
)
SELECT *, lag(total_energy_mwh, 1) OVER w AS energy_demand_lag_1d, lag(total_energy_mwh, 7) OVER w AS energy_demand_lag_7d,
       {_r('CAST(sum(CAST(total_energy_mwh AS DECIMAL(38,6))) OVER r7 AS DOUBLE) / count(total_energy_mwh) OVER r7', 2)} AS demand_rolling_7d_avg,
       lead(total_energy_mwh, 1) OVER w AS target_next_day_demand_mwh
FROM j WINDOW w AS (PARTITION BY facility_id ORDER BY date),
     r7 AS (PARTITION BY facility_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

PROMOTION_METRICS = f"""
WITH r AS (
  SELECT {_hour('eia_period')} AS ts, facility_id, eia_region, {_num('eia_value')} AS v,
         TRY_CAST(_ingestion_timestamp AS TIMESTAMP) AS ing, ingest_seq
  FROM grid_readings WHERE eia_type = 'D'
), ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY ts, facility_id, eia_region ORDER BY ing DESC NULLS LAST, ingest_seq) AS rn FROM r
), a AS (
  SELECT count(*) AS rows_in, count(*) FILTER (WHERE v IS NULL) AS null_values_after_cast,
         count(*) FILTER (WHERE ts IS NULL) AS null_timestamps_after_cast,
         count(*) FILTER (WHERE rn > 1) AS duplicates_removed,
         count(*) FILTER (WHERE rn = 1 AND NOT (ts IS NOT NULL AND v IS NOT NULL AND v >= 0
                                              AND facility_id IN (SELECT facility_id FROM sites))) AS invalid_dropped
  FROM ranked
)
SELECT CAST(rows_in AS BIGINT) AS rows_in, CAST(null_values_after_cast AS BIGINT) AS null_values_after_cast,
       CAST(null_timestamps_after_cast AS BIGINT) AS null_timestamps_after_cast,
       CAST(duplicates_removed AS BIGINT) AS duplicates_removed, CAST(invalid_dropped AS BIGINT) AS invalid_dropped,
       CAST(rows_in - duplicates_removed - invalid_dropped AS BIGINT) AS rows_out,
       {_r('(rows_in - duplicates_removed - invalid_dropped) * 100.0 / nullif(rows_in, 0)', 1)} AS retention_pct
FROM a
"""

FIRST_N_PER_REGION = f"""
SELECT eia_region, CAST(rank AS INTEGER) AS rank, ingest_seq, eia_period, eia_value FROM (
  SELECT eia_region, ingest_seq, eia_period, eia_value,
         row_number() OVER (PARTITION BY eia_region ORDER BY {_hour('eia_period')}, ingest_seq) AS rank
  FROM grid_readings WHERE eia_type = 'D' AND {_hour('eia_period')} IS NOT NULL
) WHERE rank <= 500
"""

ENERGY_REVISION_HISTORY = f"""
WITH r AS (
  SELECT eia_region, {_hour('eia_period')} AS ts, {_num('eia_value')} AS v,
         TRY_CAST(_ingestion_timestamp AS TIMESTAMP) AS ing, ingest_seq
  FROM grid_readings WHERE eia_type = 'D'
)
SELECT eia_region, ts AS measurement_timestamp, CAST(count(*) AS BIGINT) AS arrivals,
       CAST(count(DISTINCT v) AS BIGINT) AS distinct_values,
       arg_min(v, (ing IS NULL, ing, ingest_seq)) AS first_value,
       arg_max(v, (ing IS NOT NULL, ing, -ingest_seq)) AS latest_value,
       max(v) - min(v) AS value_spread, count(DISTINCT v) > 1 AS revised
FROM r WHERE ts IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2
"""

UNKNOWN_FACILITIES = """
SELECT 'grid_readings' AS source_table, facility_id, CAST(count(*) AS BIGINT) AS row_count
FROM grid_readings g WHERE NOT EXISTS (SELECT 1 FROM sites s WHERE s.facility_id = g.facility_id) GROUP BY 2
UNION ALL
SELECT 'capacity_reports', facility_id, CAST(count(*) AS BIGINT)
FROM capacity_reports c WHERE NOT EXISTS (SELECT 1 FROM sites s WHERE s.facility_id = c.facility_id) GROUP BY 2
"""

INGEST_PROFILE = f"""
SELECT 'grid_readings' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT eia_region) AS BIGINT) AS distinct_regions,
       CAST(count(DISTINCT facility_id) AS BIGINT) AS distinct_facilities,
       min({_hour('eia_period')}) AS min_time, max({_hour('eia_period')}) AS max_time,
       CAST(count(*) FILTER (WHERE _is_valid) AS BIGINT) AS valid_count
FROM grid_readings
UNION ALL
SELECT 'capacity_reports', CAST(count(*) AS BIGINT), CAST(NULL AS BIGINT), CAST(count(DISTINCT facility_id) AS BIGINT),
       min({_report_ts('report_timestamp')}), max({_report_ts('report_timestamp')}),
       CAST(count(*) FILTER (WHERE {_num('server_utilization_pct')} IS NOT NULL) AS BIGINT)
FROM capacity_reports
"""

LATE_ARRIVALS_REPORT = f"""
WITH u AS (
  SELECT 'capacity_reports' AS table_name, {_file_date('source_file')} AS file_date,
         CAST({_report_ts('report_timestamp')} AS DATE) AS business_date FROM capacity_reports
  UNION ALL
  SELECT 'billing_exports', {_file_date('source_file')},
         CASE WHEN regexp_full_match(billing_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(billing_date AS DATE) END
  FROM billing_exports
)
SELECT table_name, file_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE business_date < file_date) AS BIGINT) AS late_rows,
       CAST(max(file_date - business_date) FILTER (WHERE business_date < file_date) AS INTEGER) AS max_lag_days
FROM u GROUP BY 1, 2
"""

BILLING_REVENUE_DAILY = f"""
WITH lines AS (
  SELECT DISTINCT facility_id, billing_date, customer_id, customer_name, contract_type, rack_count,
         power_allocation_kw, monthly_rate_usd, daily_revenue_usd, contract_start_date, contract_end_date,
         invoice_status, report_source
  FROM billing_exports
), k AS (
  SELECT *, CASE WHEN regexp_full_match(billing_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(billing_date AS DATE) END AS d
  FROM lines
)
SELECT facility_id, d AS billing_date, contract_type, coalesce({_xsum('daily_revenue_usd')}, 0.0) AS revenue_usd,
       coalesce({_xsum("CASE WHEN lower(trim(invoice_status)) = 'overdue' THEN daily_revenue_usd END")}, 0.0) AS overdue_revenue_usd,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS line_count
FROM k WHERE facility_id IS NOT NULL AND d IS NOT NULL AND contract_type IS NOT NULL GROUP BY 1, 2, 3
"""

_SUITE_TAIL = """
SELECT check_name, records_failed = 0 AS passed, records_failed, '{suite}' AS suite_name,
       CAST({n} AS INTEGER) AS total_checks,
       CAST(sum(CASE WHEN records_failed = 0 THEN 1 ELSE 0 END) OVER () AS INTEGER) AS passed_checks,
       CAST({n} - sum(CASE WHEN records_failed = 0 THEN 1 ELSE 0 END) OVER () AS INTEGER) AS failed_checks,
       sum(CASE WHEN records_failed = 0 THEN 1 ELSE 0 END) OVER () = {n} AS overall_passed
FROM checks
"""

ENERGY_QUALITY_SUITE = f"""
WITH g AS (
  SELECT eia_period, facility_id, eia_region, count(*) AS n FROM grid_readings GROUP BY ALL
), checks AS (
  SELECT 'no_null_critical_columns' AS check_name,
         CAST(sum((eia_period IS NULL)::INT + (facility_id IS NULL)::INT + (eia_value IS NULL)::INT) AS BIGINT) AS records_failed
  FROM grid_readings
  UNION ALL SELECT 'value_range_eia_value', CAST(count(*) FILTER (WHERE {_num('eia_value')} < 0 OR {_num('eia_value')} > 100000) AS BIGINT) FROM grid_readings
  UNION ALL SELECT 'no_duplicate_records', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM g
  UNION ALL SELECT 'valid_facility_ids', CAST(count(*) FILTER (WHERE facility_id IS NULL OR facility_id NOT IN
            (SELECT facility_id FROM sites WHERE grid_code IS NOT NULL)) AS BIGINT) FROM grid_readings
  UNION ALL SELECT 'timestamp_freshness', CAST(count(*) FILTER (WHERE TRY_CAST(_ingestion_timestamp AS TIMESTAMP)
            < TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 25 HOUR) AS BIGINT) FROM grid_readings
)
{_SUITE_TAIL.format(suite='energy_bronze_validation', n=5)}
"""

CAPACITY_QUALITY_SUITE = f"""
WITH g AS (
  SELECT facility_id, report_timestamp, rack_type, count(*) AS n FROM capacity_reports GROUP BY ALL
), checks AS (
  SELECT 'no_null_critical_columns' AS check_name,
         CAST(sum((facility_id IS NULL)::INT + (report_timestamp IS NULL)::INT + (server_utilization_pct IS NULL)::INT) AS BIGINT) AS records_failed
  FROM capacity_reports
  UNION ALL SELECT 'value_range_server_utilization_pct', CAST(count(*) FILTER (WHERE {_num('server_utilization_pct')} < 0
            OR {_num('server_utilization_pct')} > 100) AS BIGINT) FROM capacity_reports
  UNION ALL SELECT 'no_duplicate_records', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM g
  UNION ALL SELECT 'valid_facility_ids', CAST(count(*) FILTER (WHERE facility_id IS NULL OR facility_id NOT IN
            (SELECT facility_id FROM sites)) AS BIGINT) FROM capacity_reports
)
{_SUITE_TAIL.format(suite='capacity_bronze_validation', n=4)}
"""

QUARANTINE_SPLIT = """
SELECT * FROM grid_readings WHERE _is_valid IS NOT DISTINCT FROM true
"""

SOURCE_SUMMARY = """
WITH m AS (
  SELECT message_id, body, (row_number() OVER (ORDER BY message_id) - 1) // 100 + 1 AS batch
  FROM queue_messages
), s AS (
  SELECT message_id, batch,
         CASE WHEN json_type(TRY_CAST(body AS JSON), '$.source') = 'VARCHAR'
                   AND json_extract_string(TRY_CAST(body AS JSON), '$.source') <> ''
              THEN json_extract_string(TRY_CAST(body AS JSON), '$.source') ELSE 'unknown' END AS source
  FROM m WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
)
SELECT source, CAST(count(*) AS BIGINT) AS total_records, CAST(count(DISTINCT batch) AS BIGINT) AS batch_files,
       CAST(max(batch) AS BIGINT) AS latest_batch
FROM s GROUP BY 1
"""

LATEST_BATCH_READ = """
WITH m AS (
  SELECT message_id, body, (row_number() OVER (ORDER BY message_id) - 1) // 100 + 1 AS batch
  FROM queue_messages
), s AS (
  SELECT message_id, batch, body,
         CASE WHEN json_type(TRY_CAST(body AS JSON), '$.source') = 'VARCHAR'
                   AND json_extract_string(TRY_CAST(body AS JSON), '$.source') <> ''
              THEN json_extract_string(TRY_CAST(body AS JSON), '$.source') ELSE 'unknown' END AS source,
         coalesce(json_extract_string(TRY_CAST(body AS JSON), '$.event_type'), '') AS event_type
  FROM m WHERE json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), f AS (
  SELECT * FROM s WHERE source = 'freshdesk' AND batch = (SELECT max(batch) FROM s WHERE source = 'freshdesk')
)
SELECT CAST(rank AS INTEGER) AS rank, message_id, source, event_type, payload FROM (
  SELECT row_number() OVER (ORDER BY message_id) AS rank, message_id, source, event_type, body AS payload FROM f
) WHERE rank <= 50
"""

FACILITY_MARGIN_DAILY = f"""
WITH b AS ({BILLING_REVENUE_DAILY}), rev AS (
  SELECT facility_id, billing_date AS date, {_xsum('revenue_usd')} AS revenue_usd FROM b GROUP BY 1, 2
), k AS ({FACILITY_ENERGY_KPIS}), e AS (
  SELECT facility_id, measurement_date AS date, total_energy_mwh AS energy_mwh FROM k
), j AS (
  SELECT coalesce(rev.facility_id, e.facility_id) AS facility_id, coalesce(rev.date, e.date) AS date,
         rev.revenue_usd, e.energy_mwh
  FROM rev FULL OUTER JOIN e ON rev.facility_id = e.facility_id AND rev.date = e.date
), c AS (
  SELECT *, {_r('energy_mwh * 1000.0 * 0.08', 2)} AS energy_cost_usd FROM j
  WHERE facility_id IN (SELECT facility_id FROM sites)
), m AS (
  SELECT *, {_r('revenue_usd - energy_cost_usd', 2)} AS margin_usd FROM c
)
SELECT facility_id, date, revenue_usd, energy_mwh, energy_cost_usd, margin_usd,
       {_r('margin_usd * 100.0 / nullif(revenue_usd, 0)', 2)} AS margin_pct
FROM m
"""
