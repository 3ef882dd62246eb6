"""DuckDB SQL stating what snapshot replay returns: the table unchanged."""

PRODUCTS_UNCHANGED_SQL = "SELECT * FROM cur_products"
