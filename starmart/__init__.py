"""A star-schema warehouse for sales, purchasing and inventory, built and queried with Spark."""
