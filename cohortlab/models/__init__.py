"""Models fitted with Spark MLlib: the boosted-tree classifier, its validation and inspection, and simpler baselines."""
