"""Column-expression helpers; all evaluate inside the JVM with no Python per row."""
