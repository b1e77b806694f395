"""DuckDB reference query for the data quality report, to independently validate the Spark plan."""

from panelytics.functions.sql import month, named_month, number, whole_number

_PARSED_COLUMNS = [
    ("resales", "month", month),
    ("resales", "resale_price", number),
    ("agent_records", "transaction_date", named_month),
    ("auctions", "month", month),
    ("auctions", "bidding_no", whole_number),
    ("auctions", "quota", number),
    ("auctions", "bids_success", number),
    ("auctions", "bids_received", number),
    ("auctions", "premium", number),
    ("housing", "estimated_completion_year", whole_number),
    ("housing", "total_number_of_units", number),
]

SOURCE_QUALITY_REPORT = "\nUNION ALL".join(f"""
    SELECT '{table}' AS source, '{column}' AS column_name, count(*) AS total_cells,
           count(*) - count({column}) AS null_cells,
           count({column}) - count({parse(column)}) AS unreadable_cells,
           (SELECT {column} FROM {table} WHERE {column} IS NOT NULL AND {parse(column)} IS NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS commonest_unreadable
    FROM {table}""" for table, column, parse in _PARSED_COLUMNS)
