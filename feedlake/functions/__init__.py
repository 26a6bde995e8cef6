"""Column expressions built from native Spark functions; all run entirely in the JVM."""
