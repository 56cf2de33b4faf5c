"""Read-only analysis: the role hierarchy, effective access, grant hygiene, storage safety and history."""
