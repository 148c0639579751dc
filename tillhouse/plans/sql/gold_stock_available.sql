SELECT * FROM stock_mart
