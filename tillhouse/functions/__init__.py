"""Column expressions shared by all jobs. They run entirely in the JVM, without Python UDFs."""
