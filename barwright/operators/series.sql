-- Staged bars, returns, window and recursive indicators and the fact over ohlcv_raw,
-- as DuckDB CTEs; a query appends its own SELECT.
-- The EMA and Wilder recurrences step one row at a time in a recursive CTE,
-- carrying for each smoothing the value y and the decayed weight w of the last
-- observation, so NULL inputs follow the (w * (1 - a) * y + a * x) / (w * (1 - a) + a) rule.
WITH RECURSIVE staged AS (
    SELECT symbol, trading_date, open, high, low, close, volume, sector
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY symbol, trading_date
            ORDER BY open ASC NULLS FIRST, high ASC NULLS FIRST, low ASC NULLS FIRST,
                     close ASC NULLS FIRST, volume ASC NULLS FIRST, sector ASC NULLS FIRST
        ) AS rn
        FROM ohlcv_raw
    ) WHERE rn = 1
),
numbered AS (
    SELECT *, row_number() OVER w AS n, lag(close) OVER w AS prev, symbol || '-' || strftime(trading_date, '%Y-%m-%d') AS ohlcv_id
    FROM staged
    WINDOW w AS (PARTITION BY symbol ORDER BY trading_date)
),
returns AS (
    SELECT *,
        CASE WHEN prev <> 0 THEN (close - prev) / prev END AS daily_return,
        CASE WHEN prev <> 0 AND close / prev > 0 THEN ln(close / prev) END AS log_return
    FROM numbered
),
windowed AS (
    SELECT *,
        CASE WHEN n >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
        CASE WHEN n >= 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
        CASE WHEN n >= 20 THEN stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY trading_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS volatility_20d,
        CASE WHEN daily_return IS NULL THEN NULL ELSE greatest(daily_return, 0e0) END AS gain,
        CASE WHEN daily_return IS NULL THEN NULL ELSE greatest(-daily_return, 0e0) END AS loss
    FROM returns
),
rec AS (
    SELECT symbol, n,
        close AS e20, CASE WHEN close IS NULL THEN NULL ELSE 1e0 END AS w20,
        close AS e50, CASE WHEN close IS NULL THEN NULL ELSE 1e0 END AS w50,
        gain AS ag, CASE WHEN gain IS NULL THEN NULL ELSE 1e0 END AS wg,
        loss AS al, CASE WHEN loss IS NULL THEN NULL ELSE 1e0 END AS wl
    FROM windowed WHERE n = 1
    UNION ALL
    SELECT b.symbol, b.n,
        CASE WHEN r.e20 IS NULL THEN b.close WHEN b.close IS NULL THEN r.e20
             ELSE (r.w20 * (1 - 2e0/21) * r.e20 + 2e0/21 * b.close) / (r.w20 * (1 - 2e0/21) + 2e0/21) END,
        CASE WHEN r.e20 IS NULL THEN (CASE WHEN b.close IS NULL THEN NULL ELSE 1e0 END)
             WHEN b.close IS NULL THEN r.w20 * (1 - 2e0/21) ELSE 1e0 END,
        CASE WHEN r.e50 IS NULL THEN b.close WHEN b.close IS NULL THEN r.e50
             ELSE (r.w50 * (1 - 2e0/51) * r.e50 + 2e0/51 * b.close) / (r.w50 * (1 - 2e0/51) + 2e0/51) END,
        CASE WHEN r.e50 IS NULL THEN (CASE WHEN b.close IS NULL THEN NULL ELSE 1e0 END)
             WHEN b.close IS NULL THEN r.w50 * (1 - 2e0/51) ELSE 1e0 END,
        CASE WHEN r.ag IS NULL THEN b.gain WHEN b.gain IS NULL THEN r.ag
             ELSE (r.wg * (1 - 1e0/14) * r.ag + 1e0/14 * b.gain) / (r.wg * (1 - 1e0/14) + 1e0/14) END,
        CASE WHEN r.ag IS NULL THEN (CASE WHEN b.gain IS NULL THEN NULL ELSE 1e0 END)
             WHEN b.gain IS NULL THEN r.wg * (1 - 1e0/14) ELSE 1e0 END,
        CASE WHEN r.al IS NULL THEN b.loss WHEN b.loss IS NULL THEN r.al
             ELSE (r.wl * (1 - 1e0/14) * r.al + 1e0/14 * b.loss) / (r.wl * (1 - 1e0/14) + 1e0/14) END,
        CASE WHEN r.al IS NULL THEN (CASE WHEN b.loss IS NULL THEN NULL ELSE 1e0 END)
             WHEN b.loss IS NULL THEN r.wl * (1 - 1e0/14) ELSE 1e0 END
    FROM rec r JOIN windowed b ON b.symbol = r.symbol AND b.n = r.n + 1
),
fact AS (
SELECT w.symbol, w.trading_date, w.sector, w.open, w.high, w.low, w.close, w.volume,
    w.daily_return, w.log_return, w.sma_20, w.sma_50, w.volatility_20d,
    CASE WHEN w.n >= 20 THEN r.e20 END AS ema_20,
    CASE WHEN w.n >= 50 THEN r.e50 END AS ema_50,
    CASE WHEN w.n >= 14 AND r.al IS NOT NULL THEN
        CASE WHEN r.al = 0 THEN 100e0 ELSE 100e0 - 100e0 / (1 + r.ag / r.al) END END AS rsi_14,
    w.n AS ticker_row_num, w.ohlcv_id, w.gain, w.loss, r.ag AS avg_gain, r.al AS avg_loss
FROM windowed w JOIN rec r ON r.symbol = w.symbol AND r.n = w.n
)
