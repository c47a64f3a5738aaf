"""Reusable relational steps: scoped filters, star joins, grouped measures, cubes, ranks and duplicate merging."""
