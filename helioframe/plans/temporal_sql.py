"""DuckDB reference queries for the `temporal` jobs. The spectrum uses a naive DFT, so it only suits small tables."""

from helioframe.plans.feeds_sql import HOURLY_OUTPUT, HOURLY_WEATHER
from helioframe.plans.profile_sql import DAILY_PROFILE

OUTPUT_SERIES = f"""
SELECT site_id, ts, kwp, row_number() OVER (PARTITION BY site_id ORDER BY ts) - 1 AS pos, count(*) OVER site AS n,
    kwp - avg(kwp) OVER site AS x, min(kwp) OVER site < max(kwp) OVER site AS varies
FROM ({HOURLY_OUTPUT}) WHERE kwp IS NOT NULL WINDOW site AS (PARTITION BY site_id)"""

LAG_CORRELATIONS = f"""
WITH series AS (
    SELECT * FROM ({OUTPUT_SERIES}) WHERE varies
), sums AS (
    SELECT a.site_id, a.n, lag_rows::INT AS lag_rows, sum(a.x * b.x) AS product
    FROM (SELECT *, unnest(range(169)) AS lag_rows FROM series) a
    JOIN series b ON b.site_id = a.site_id AND b.pos = a.pos - lag_rows GROUP BY ALL
)
SELECT site_id, n, lag_rows, product / first(product) OVER (PARTITION BY site_id ORDER BY lag_rows) AS acf FROM sums"""

OUTPUT_ACF = f"""
SELECT site_id, lag_rows, acf, if(lag_rows = 0, 0, 1.96 * sqrt((1 + 2 * sum(if(lag_rows > 0, acf * acf, 0)) OVER (
    PARTITION BY site_id ORDER BY lag_rows ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / n)) AS band
FROM ({LAG_CORRELATIONS})"""

OUTPUT_PACF = f"""
WITH RECURSIVE solved AS (
    SELECT site_id, n, list(acf ORDER BY lag_rows)[2:] AS r, 0 AS k, []::DOUBLE[] AS a
    FROM ({LAG_CORRELATIONS}) GROUP BY site_id, n
    UNION ALL
    SELECT site_id, n, r, k + 1, list_append([a[j] - newest * a[k + 1 - j] FOR j IN range(1, k + 1)], newest)
    FROM (
        SELECT *, (r[k + 1] - coalesce(list_sum([a[j] * r[k + 1 - j] FOR j IN range(1, k + 1)]), 0))
            / (1 - coalesce(list_sum([a[j] * r[j] FOR j IN range(1, k + 1)]), 0)) AS newest
        FROM solved WHERE k < least(40, n // 2)
    )
)
SELECT site_id, k AS lag_rows, if(k = 0, 1, a[k]) AS pacf, if(k = 0, 0, 1.96 / sqrt(n)) AS band FROM solved"""

INFORMATIVE_LAGS = f"""
WITH acf AS ({OUTPUT_ACF}), direct AS (
    SELECT site_id, coalesce(list(lag_rows ORDER BY lag_rows) FILTER (lag_rows > 0 AND abs(pacf) > band), [])
        AS pacf_lags
    FROM ({OUTPUT_PACF}) GROUP BY site_id
), overall AS (
    SELECT site_id, max(lag_rows) FILTER (lag_rows > 0 AND abs(acf) > band) AS last_acf_lag FROM acf GROUP BY site_id
), daily AS (
    SELECT site_id, lag_rows AS best_daily_lag, acf AS best_daily_acf FROM acf WHERE lag_rows > 0 AND lag_rows % 24 = 0
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY round(acf, 9) DESC, lag_rows) = 1
)
SELECT * FROM direct JOIN overall USING (site_id) LEFT JOIN daily USING (site_id)"""

SEASONAL_DECOMPOSITION = f"""
WITH trended AS (
    SELECT site_id, ts, pos, kwp, pos % 24 AS phase, CASE WHEN pos BETWEEN 12 AND n - 13 THEN
        (avg(kwp) OVER (w ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)
        + avg(kwp) OVER (w ROWS BETWEEN 11 PRECEDING AND 12 FOLLOWING)) / 2 END AS trend
    FROM ({OUTPUT_SERIES}) WHERE n >= 48 WINDOW w AS (PARTITION BY site_id ORDER BY pos)
), phases AS (
    SELECT site_id, phase, avg(kwp - trend) - avg(avg(kwp - trend)) OVER (PARTITION BY site_id) AS seasonal
    FROM trended GROUP BY site_id, phase
)
SELECT site_id, ts, pos, kwp, trend, seasonal, kwp - trend - seasonal AS residual
FROM trended JOIN phases USING (site_id, phase)"""

RESIDUAL_EVENTS = f"""
WITH events AS (
    SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY abs(round(residual, 6)) DESC, ts)::INT AS place,
        ts, kwp, residual
    FROM ({SEASONAL_DECOMPOSITION}) WHERE round(residual, 6) != 0 QUALIFY place <= 10
)
SELECT events.*, ghi, clouds_all, weather_description FROM events LEFT JOIN ({HOURLY_WEATHER}) USING (site_id, ts)"""

SPECTRUM_BINS = f"""
SELECT site_id, n, varies, bin_no, (sum(x * cos(angle)) ** 2 + sum(x * sin(angle)) ** 2) / n AS spectral_power
FROM (SELECT *, 2 * pi() * (bin_no * pos % n) / n AS angle
    FROM (SELECT *, unnest(range(n // 2 + 1)) AS bin_no FROM ({OUTPUT_SERIES})))
GROUP BY site_id, n, varies, bin_no"""

POWER_SPECTRUM = f"SELECT site_id, bin_no, bin_no / n AS frequency, spectral_power FROM ({SPECTRUM_BINS})"

DOMINANT_PERIODS = f"""
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY round(power_share, 9) DESC, bin_no)::INT AS place,
    bin_no, n / bin_no AS period_hours, spectral_power, power_share
FROM (SELECT *, spectral_power / sum(spectral_power) OVER (PARTITION BY site_id) AS power_share
    FROM ({SPECTRUM_BINS}) WHERE varies AND bin_no > 0)
QUALIFY place <= 5"""

TEMPORAL_REPORT = f"""
SELECT * FROM (SELECT DISTINCT site_id, n AS n_hours FROM ({OUTPUT_SERIES}))
LEFT JOIN (
    SELECT site_id, max(acf) FILTER (lag_rows = 24) AS acf_24, max(acf) FILTER (lag_rows = 168) AS acf_168
    FROM ({LAG_CORRELATIONS}) GROUP BY site_id) USING (site_id)
LEFT JOIN (SELECT site_id, pacf AS pacf_24 FROM ({OUTPUT_PACF}) WHERE lag_rows = 24) USING (site_id)
LEFT JOIN (
    SELECT site_id, max(seasonal) - min(seasonal) AS seasonal_range
    FROM ({SEASONAL_DECOMPOSITION}) GROUP BY site_id) USING (site_id)
LEFT JOIN (
    SELECT site_id, first(hour_of_day ORDER BY round(q50, 9) DESC, hour_of_day) AS peak_hour
    FROM ({DAILY_PROFILE}) GROUP BY site_id) USING (site_id)
LEFT JOIN (
    SELECT site_id, period_hours AS main_period_hours FROM ({DOMINANT_PERIODS}) WHERE place = 1) USING (site_id)"""
