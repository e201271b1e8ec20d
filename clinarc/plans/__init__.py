"""Plans: staging, current tables, marts, reports and the jobs that run them."""
