"""Column expressions that run entirely in the JVM and return null instead of raising on invalid input."""
