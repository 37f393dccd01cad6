WITH quarters AS (
    SELECT
        cc_code,
        date_trunc('quarter', po_date)::DATE AS quarter_start,
        count(*) AS order_count,
        coalesce(sum(cost), 0)::DECIMAL(28, 2) AS spend
    FROM purchases
    WHERE po_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    cc_code,
    quarter_start,
    (
        SELECT cc_description
        FROM purchases
        WHERE cc_code IS NOT DISTINCT FROM this.cc_code
            AND po_date IS NOT NULL
            AND cc_description IS NOT NULL
        GROUP BY cc_description
        ORDER BY count(*) DESC, cc_description
        LIMIT 1
    ) AS cc_description,
    order_count,
    spend,
    sum(spend) OVER (PARTITION BY cc_code ORDER BY quarter_start)::DECIMAL(28, 2) AS running_spend,
    (
        SELECT spend
        FROM quarters
        WHERE cc_code IS NOT DISTINCT FROM this.cc_code
            AND quarter_start = this.quarter_start - INTERVAL 1 YEAR
    ) AS prior_year_spend
FROM quarters this
