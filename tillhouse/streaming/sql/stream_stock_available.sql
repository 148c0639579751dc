SELECT sku, amount, current_stock, available, coalesce(available < 0, false) AS oversold FROM stock_mart
