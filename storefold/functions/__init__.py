"""Column-level helpers: native expressions plus a few vectorised text UDFs."""
