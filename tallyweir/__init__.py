"""Spark jobs for survey warehousing, sensor telemetry, model inference and image augmentation."""

__version__ = "0.1.0"
