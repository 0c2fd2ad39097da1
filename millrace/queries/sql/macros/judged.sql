-- A table of heights with the column spike. The walk takes one block after the other.
WITH RECURSIVE steps AS (
    SELECT
        site_id, measured_at, reading, lag(reading) OVER series AS earlier, reading - earlier AS change,
        measured_at - lag(measured_at) OVER series > INTERVAL 10 MINUTE AS long_step
    FROM $1
    WINDOW series AS (PARTITION BY site_id ORDER BY measured_at)),
jumps AS (
    SELECT *, count(*) FILTER (long_step) OVER (PARTITION BY site_id ORDER BY measured_at) AS long_steps
    FROM steps
    QUALIFY abs(change) > 30 + 1e-9 AND NOT long_step),
returning_jumps AS (
    SELECT up.site_id, up.measured_at AS jump_at, min(back.measured_at) AS return_at
    FROM jumps up JOIN jumps back USING (site_id, long_steps)
    WHERE back.measured_at > up.measured_at AND back.measured_at <= up.measured_at + INTERVAL 60 MINUTE
        AND up.change * back.change < 0 AND abs(back.reading - up.earlier) <= 12 + 1e-9
    GROUP BY ALL),
walk AS (
    SELECT site_id, min(jump_at) AS jump_at, arg_min(return_at, jump_at) AS return_at
    FROM returning_jumps GROUP BY site_id
    UNION ALL
    SELECT later.site_id, min(later.jump_at), arg_min(later.return_at, later.jump_at)
    FROM walk JOIN returning_jumps later ON later.site_id = walk.site_id AND later.jump_at > walk.return_at
    GROUP BY later.site_id)
SELECT point.*, jump_at IS NOT NULL AS spike
FROM $1 point
LEFT JOIN walk ON walk.site_id = point.site_id AND measured_at >= jump_at AND measured_at < return_at
