"""Case/control analysis of gene expression on Apache Spark."""

__version__ = "0.1.0"
