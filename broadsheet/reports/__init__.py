"""Reports on the export by staff member, branch and stock, computed without building the wide table."""
