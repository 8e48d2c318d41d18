"""Named jobs over a folder of tables; see ``plans.jobs``."""
