"""Data sources and storage: input tables, manually maintained reference tables and the warehouse directory."""
