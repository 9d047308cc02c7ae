"""Typed staging views, one per raw table, with no joins, business logic or data cleansing."""
