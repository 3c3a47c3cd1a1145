"""Query plans over the derived tables and the jobs that build them."""
