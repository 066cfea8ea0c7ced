"""DataFrame -> DataFrame building blocks of the pipelines and reports."""
