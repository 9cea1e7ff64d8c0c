SELECT *, count(DISTINCT forecast_id) OVER (PARTITION BY stock_code, sale_date) AS versions
FROM $clip_forecast
QUALIFY row_number() OVER (PARTITION BY stock_code, sale_date ORDER BY issued_ts DESC, forecast_id DESC) = 1
