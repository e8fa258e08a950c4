"""Read source files and write tables on any file system that Spark supports."""
