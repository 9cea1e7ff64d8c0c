SELECT count(*) FILTER (is_copy) AS duplicate_rows, avg(if(is_copy, 1, 0)) AS duplicate_share
FROM $numbered_copies
