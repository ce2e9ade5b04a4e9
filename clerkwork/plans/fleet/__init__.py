"""Fleet maintenance jobs for host services and the update server."""
