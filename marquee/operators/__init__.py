"""Generic ``DataFrame -> DataFrame`` operators used by the film job."""
