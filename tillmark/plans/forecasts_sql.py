"""DuckDB reference queries for the forecast tables."""

_RESPONSES = """
    responses AS (
        SELECT row_number() OVER () AS response, *,
               if(json_valid(body), body, NULL) -> '$.list' AS elements,
               CASE WHEN http_status IS NULL THEN 'no_response'
                    WHEN http_status >= 400 THEN 'http_error'
                    WHEN json_type(elements) = 'ARRAY' THEN 'ok' ELSE 'bad_body' END AS outcome
        FROM forecast_raw)"""


def _extract_json_number(path: str) -> str:
    is_number = f"json_type(step, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast(step ->> '{path}' AS DOUBLE), NULL)"


_STEPS = f"""{_RESPONSES},
    steps AS (
        SELECT response, location_id, fetched_at,
               try_cast(step ->> '$.dt' AS BIGINT) AS dt,
               if(dt BETWEEN -62135596800 AND 253402300799, dt, NULL) AS dated,
               make_timestamp(dated * 1000000) AS utc,
               {_extract_json_number("$.main.temp")} AS temp, {_extract_json_number("$.wind.speed")} AS speed_wind_s
        FROM (SELECT *, unnest(elements -> '$[*]') AS step FROM responses WHERE outcome = 'ok')
        WHERE json_type(step, '$.dt') IN ('BIGINT', 'UBIGINT'))"""

RESPONSE_LOG = f"""
    WITH {_STEPS}
    SELECT r.location_id, lat, lon, r.fetched_at, outcome,
           if(outcome = 'ok', count(dt), NULL)::INT AS step_count,
           arg_min_null(utc, dt) AS first_step, arg_max_null(utc, dt) AS last_step
    FROM responses r LEFT JOIN steps USING (response)
    GROUP BY response, r.location_id, lat, lon, r.fetched_at, outcome"""

FORECAST_STEPS = f"""
    WITH {_STEPS}
    SELECT location_id, fetched_at, utc::DATE AS forecast_date,
           strftime(utc, '%H:%M:%S') AS forecast_time, epoch(utc::TIME)::INT AS time_seconds,
           temp, speed_wind_s
    FROM steps"""

LATEST_FORECAST = f"""
    WITH {_STEPS}
    SELECT DISTINCT ON (location_id, utc)
           location_id, utc AS forecast_at, fetched_at, temp, speed_wind_s
    FROM steps ORDER BY fetched_at DESC, temp DESC NULLS LAST, speed_wind_s DESC NULLS LAST"""

INTRADAY_PROFILE = f"""
    WITH {_STEPS}
    SELECT location_id, clock::DATE AS forecast_date, epoch(clock::TIME)::INT AS time_seconds,
           strftime(clock, '%H:%M') AS time_label, count(*) AS points,
           if(abs(avg(temp)) <= 1e-9, 0, avg(temp)) AS avg_temp,
           if(abs(avg(speed_wind_s)) <= 1e-9, 0, avg(speed_wind_s)) AS avg_wind
    FROM (SELECT *, timezone('Europe/Helsinki', timezone('UTC', utc)) AS clock FROM steps)
    GROUP BY location_id, clock"""
