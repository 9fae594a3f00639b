"""Predefined queries over the stored graphs.

Every query takes a session and the input table directory (see `sources.tables`) and returns a
DataFrame. The `*_SQL` constant next to a query is its reference implementation in DuckDB SQL,
written for clarity rather than scale; the tests validate each query against it. For approximate
queries, the reference SQL computes the exact result.
"""
