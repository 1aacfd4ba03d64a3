"""Column expressions shared by the operators, and the Avro codec used inside tasks."""
