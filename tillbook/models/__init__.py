"""Time series models: correlation, seasonality, forecasting, imputation, similarity and classification.

Spark handles grouping, aggregation and joins. For models that iterate over a series, each series is
packed into a single row and a vectorised NumPy routine fits hundreds of them per batch; see ``matrices``.
"""
