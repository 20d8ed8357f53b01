"""Column expressions shared by the jobs; all run JVM-side inside codegen."""
