SELECT * FROM deals WHERE date IS NULL OR date >= DATE '2012-01-01'
