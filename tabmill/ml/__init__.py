"""Feature pipelines, classifiers and model evaluation built on Spark MLlib."""
