-- uses: session_rollup
SELECT
    this.session_id,
    this.user_id,
    this.session_start,
    count(earlier.session_id) AS prior_sessions,
    count(*) FILTER (earlier.is_abandoned_cart) AS prior_abandoned,
    count(*) FILTER (earlier.has_purchase) AS prior_buying,
    coalesce(sum(earlier.purchase_value), 0) AS prior_purchase_value,
    min(epoch(this.session_start) - epoch(earlier.session_end))::BIGINT AS seconds_since_last
FROM session_rollup AS this
LEFT JOIN session_rollup AS earlier ON earlier.user_id = this.user_id AND earlier.session_end < this.session_start
WHERE this.has_cart
GROUP BY ALL
