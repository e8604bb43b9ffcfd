"""Field agent activity: workdays, routes and store coverage."""
