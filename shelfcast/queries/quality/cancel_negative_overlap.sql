SELECT count(*) FILTER (quantity < 0) AS cancelled_negative, count(*) AS cancelled
FROM $flagged_lines
WHERE is_cancellation
