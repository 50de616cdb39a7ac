"""DataFrame -> DataFrame operators for change feeds and the views they maintain."""
