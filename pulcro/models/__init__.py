"""Models fitted with Spark ML on cleaned data. Each is a ``PipelineModel`` that can be saved and loaded."""
