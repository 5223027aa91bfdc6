"""Jobs that read a site's committed state, apply operators and commit the changes."""
