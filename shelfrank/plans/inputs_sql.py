"""Shared common table expressions (CTEs) for the SQL versions of the named queries.

They favour readability over scalability, so they use global windows and self-joins. Each constant
named after a table also includes the upstream CTEs that the table depends on.
"""

DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
VALID_TIMESTAMP = "(timestamp >= 0 AND timestamp < epoch_ms(TIMESTAMP '2262-01-01'))"
EVENT_TIME = f"epoch_ms(CASE WHEN {VALID_TIMESTAMP} THEN timestamp END)"
KNOWN_EVENT = "event IN ('view', 'addtocart', 'transaction')"
VALID_EVENT = f"visitorid IS NOT NULL AND itemid IS NOT NULL AND {KNOWN_EVENT} AND {VALID_TIMESTAMP}"
EVENT_WEIGHT = "CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END"
FUNNEL_COUNTS = """
    count(*) FILTER (event = 'view') AS views,
    count(*) FILTER (event = 'addtocart') AS carts,
    count(*) FILTER (event = 'transaction') AS transactions"""

DISTINCT_EVENTS = "distinct_events AS (SELECT DISTINCT * FROM shop_events)"

PROPERTIES = (
    "properties AS (FROM item_properties_a UNION ALL BY NAME FROM item_properties_b)"
)

PRICE_ROWS = f"""{PROPERTIES},
price_rows AS (
    SELECT itemid, timestamp, value,
           CASE WHEN regexp_full_match(bare, {DECIMAL_PATTERN})
                 AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS number
    FROM (SELECT *, trim(replace(value, 'n', ''), ' ') AS bare FROM properties)
    WHERE property = '790'
)"""

PRICES = f"""{PRICE_ROWS},
observations AS (
    SELECT itemid AS item_id, max(number) AS value, timestamp AS observed_ms
    FROM price_rows
    WHERE number > 0 AND itemid IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY itemid, timestamp
),
prices AS (
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY observed_ms DESC) = 1
)"""

SCORED_EVENTS = f"""{PRICE_ROWS}, {DISTINCT_EVENTS},
item_values AS (
    SELECT itemid, number AS value
    FROM (
        FROM price_rows
        WHERE itemid IS NOT NULL AND timestamp IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY itemid ORDER BY timestamp DESC, value DESC NULLS LAST) = 1
    )
    WHERE number IS NOT NULL
),
scored_events AS (
    SELECT visitorid AS user_id, itemid AS item_id, {EVENT_WEIGHT} AS score, value,
           {EVENT_TIME} AS timestamp
    FROM distinct_events JOIN item_values USING (itemid)
)"""

PARSED_LINES = rf"""
split_lines AS (
    SELECT line_id, file_name, string_split(text, ',') AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM event_lines)
    WHERE text NOT IN ('', 'timestamp,visitorid,event,itemid,transactionid')
),
checked_lines AS (
    SELECT line_id, file_name,
           CASE WHEN len(fields) = 5 AND list_bool_and([
               x = '' OR (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL)
               FOR x IN [fields[1], fields[2], fields[4], fields[5]]
           ]) THEN fields END AS fields
    FROM split_lines
),
typed_lines AS (
    SELECT line_id, file_name, fields IS NULL AS malformed,
           try_cast(fields[1] AS BIGINT) AS timestamp, try_cast(fields[2] AS BIGINT) AS visitorid,
           nullif(fields[3], '') AS event, try_cast(fields[4] AS BIGINT) AS itemid,
           try_cast(fields[5] AS BIGINT) AS transactionid
    FROM checked_lines
),
parsed_lines AS (
    SELECT *, CASE WHEN malformed THEN 'malformed' WHEN {VALID_EVENT} THEN 'ok' ELSE 'invalid' END
              AS status
    FROM typed_lines
)"""

INTERACTIONS = f"""{PRICES},
consolidated AS (
    SELECT visitorid AS user_id, item_id, event, value, {EVENT_TIME} AS timestamp
    FROM shop_events JOIN prices ON itemid = item_id
    WHERE {VALID_EVENT}
),
interactions AS (
    SELECT user_id, item_id, sum({EVENT_WEIGHT})::BIGINT AS score, max(value) AS value,
           max(timestamp) AS timestamp
    FROM consolidated
    GROUP BY user_id, item_id
)"""

LABELLED_INTERACTIONS = f"""{INTERACTIONS},
labelled AS MATERIALIZED (
    SELECT *, CASE WHEN row_number() OVER by_time <= 3 * count(*) OVER () // 5 THEN 'train'
                   WHEN row_number() OVER by_time <= 4 * count(*) OVER () // 5 THEN 'val'
                   ELSE 'test' END AS split
    FROM interactions
    WINDOW by_time AS (ORDER BY timestamp, user_id, item_id)
)"""

SPLITS = f"""{LABELLED_INTERACTIONS},
passes AS (
    SELECT 0 AS pass_no, user_id, item_id, true AS strong FROM labelled WHERE split = 'train'
    UNION ALL
    SELECT pass_no + 1, user_id, item_id,
           count(*) OVER (PARTITION BY user_id) >= 2 AND count(*) OVER (PARTITION BY item_id) >= 5
    FROM (SELECT *, bool_and(strong) OVER () AND pass_no > 0 AS settled FROM passes)
    WHERE strong AND NOT settled
),
core AS MATERIALIZED (FROM passes QUALIFY pass_no = max(pass_no) OVER () AND strong),
splits AS MATERIALIZED (
    FROM labelled
    WHERE user_id IN (SELECT user_id FROM core) AND item_id IN (SELECT item_id FROM core)
),
train AS (FROM splits WHERE split = 'train'),
popularity AS (
    SELECT item_id, sum(score)::BIGINT AS score,
           row_number() OVER (ORDER BY sum(score) DESC, item_id) AS rank
    FROM train
    GROUP BY item_id
)"""

ITEM_NEIGHBORS = f"""{SPLITS},
item_lengths AS (SELECT item_id, sum(ln(1 + score)) AS length FROM train GROUP BY item_id),
totals AS (SELECT count(*) AS items, avg(length) AS mean_length FROM item_lengths),
weights AS MATERIALIZED (
    SELECT user_id, item_id, ln(1 + score) AS x, ln(items) - ln(1 + history) AS idf,
           idf * x * 2.2e0 / (1.2e0 * (0.25e0 + 0.75e0 * length / mean_length) + x) AS weight
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS history FROM train)
    JOIN item_lengths USING (item_id)
    CROSS JOIN totals
),
neighbors AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY item_id ORDER BY round(similarity, 6) DESC, neighbor_id)::INT AS rank
    FROM (
        SELECT a.item_id, b.item_id AS neighbor_id, sum(a.weight * b.weight) AS similarity
        FROM weights a JOIN weights b USING (user_id)
        GROUP BY a.item_id, b.item_id
    )
)"""

NEIGHBOR_LISTS = """
neighbor_lists AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY n_neighbors, user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank
    FROM (
        SELECT n_neighbors, user_id, neighbor_id AS item_id, sum(x * similarity) AS score
        FROM weights JOIN neighbors USING (item_id) JOIN settings ON rank <= n_neighbors
        GROUP BY n_neighbors, user_id, neighbor_id
    ) ANTI JOIN train USING (user_id, item_id)
)"""

PRODUCTION_LISTS = (
    f"{ITEM_NEIGHBORS}, settings AS (SELECT 50 AS n_neighbors), {NEIGHBOR_LISTS}"
)

RESPONSES = f"""{PRODUCTION_LISTS},
answers AS (
    SELECT request_id, requested_at, user_id, coalesce(k, 10) AS k,
           CASE WHEN user_id IS NULL OR k < 1 THEN 'rejected' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN coalesce(items, [])[1:coalesce(k, 10)] END
               AS recommendations
    FROM rec_requests
    LEFT JOIN (
        SELECT user_id, list(item_id ORDER BY rank) AS items FROM neighbor_lists GROUP BY user_id
    ) USING (user_id)
)"""

# Requires the CTEs cases(system, truth, catalog_size), lists(system, user_id, rank, item_id) and
# relevant(truth, user_id, item_id, value).
METRICS = """
audience AS (SELECT truth, user_id, count(*) AS relevant_count FROM relevant GROUP BY ALL),
matched AS (
    FROM cases
    JOIN audience USING (truth)
    LEFT JOIN (FROM lists WHERE rank <= 10) USING (system, user_id)
    LEFT JOIN (SELECT *, true AS hit FROM relevant) USING (truth, user_id, item_id)
),
per_user AS (
    SELECT system, truth, user_id, relevant_count,
           count(rank)::INT AS list_length, count(hit)::INT AS hits,
           hits / 10e0 AS precision, hits / relevant_count AS recall,
           coalesce(sum(1 / log2(rank + 1)) FILTER (hit), 0)
               / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(relevant_count, 10))])
               AS ndcg,
           (hits > 0)::DOUBLE AS hit_rate, coalesce(sum(value), 0) AS revenue,
           min(rank) FILTER (hit) AS first_hit
    FROM matched
    GROUP BY system, truth, user_id, relevant_count
),
metrics AS (
    SELECT system, truth, count(user_id) AS users,
           count(*) FILTER (list_length > 0) AS users_with_list,
           coalesce(sum(relevant_count), 0)::BIGINT AS relevant_pairs,
           coalesce(avg(precision), 0) AS precision, coalesce(avg(recall), 0) AS recall,
           coalesce(avg(ndcg), 0) AS ndcg, coalesce(avg(hit_rate), 0) AS hit_rate,
           coalesce(any_value(listed / nullif(catalog_size, 0)), 0) AS coverage,
           coalesce(sum(revenue), 0) AS revenue
    FROM cases
    LEFT JOIN per_user USING (system, truth)
    LEFT JOIN (
        SELECT system, truth, count(DISTINCT item_id) AS listed FROM matched GROUP BY ALL
    ) USING (system, truth)
    GROUP BY system, truth
)"""

METRIC_COLUMNS = "precision, recall, ndcg, hit_rate, coverage, revenue"
