"""DuckDB reference queries for the source jobs."""

SEED_LOAD = """
SELECT 'watchlist' AS list_name, symbol AS list_key, company_name AS list_value, is_active FROM watchlist
UNION ALL
SELECT 'sector_etfs', sector, etf_symbol, NULL FROM sector_etfs"""
