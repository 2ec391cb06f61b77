"""End-to-end plans: each query reads the tables under a root folder and
returns a DataFrame; the jobs also write their tables."""
