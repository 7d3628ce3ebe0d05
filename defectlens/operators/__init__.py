"""Report operators: ``DataFrame -> DataFrame`` functions over the issue table."""
