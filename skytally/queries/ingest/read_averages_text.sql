SELECT * FROM averages_values
