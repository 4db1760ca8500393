-- Sets grow by one larger topping at a time, and only those that are still frequent grow further.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT row_number() OVER () AS line, extras FROM customer_orders
), items AS MATERIALIZED (
    SELECT DISTINCT line, topping_id
    FROM (SELECT line, trim(unnest(string_split(extras, ',')), ' ') AS token FROM lines)
    JOIN pizza_toppings ON topping_id = try_cast(regexp_extract(token, '^[0-9]+$') AS BIGINT)
), total AS MATERIALIZED (
    SELECT count(DISTINCT line) AS all_baskets FROM items
), contained AS (
    SELECT DISTINCT line, []::BIGINT[] AS ids FROM items
    UNION ALL
    SELECT line, list_append(ids, topping_id)
    FROM contained JOIN items USING (line)
    WHERE len(ids) = 0 OR topping_id > ids[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY ids, topping_id) >= greatest(1000, (SELECT all_baskets FROM total))
)
SELECT array_to_string(ids, ',') AS topping_ids, len(ids)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT all_baskets FROM total) AS support
FROM contained
WHERE len(ids) > 0
GROUP BY ids
