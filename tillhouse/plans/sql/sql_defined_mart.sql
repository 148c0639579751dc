SELECT brand, model_year, count(DISTINCT p.product_id) AS products, count(DISTINCT s.product_id) AS sold_products,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT s.product_id) / count(DISTINCT p.product_id) AS sold_share
FROM products p LEFT JOIN sales s ON s.product_id = p.product_id
GROUP BY ALL
