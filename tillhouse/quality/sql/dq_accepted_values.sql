SELECT status, count(*) AS occurrences FROM raw_orders WHERE status NOT IN ('new', 'paid', 'cancelled') GROUP BY ALL
