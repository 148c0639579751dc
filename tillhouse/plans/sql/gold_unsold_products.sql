SELECT * FROM unsold_mart
