"""Column-level building blocks: scalar expressions, distributions and fuzzy memberships."""
