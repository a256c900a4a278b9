"""DataFrame operators shared by the jobs. All are designed for heavily skewed keys."""
