SELECT product_id, product_name, list_price, model_year::INT AS model_year, brand_name, category_name
FROM products JOIN brands USING (brand_id) JOIN categories USING (category_id)
