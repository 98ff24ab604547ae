"""Column builders shared by the operators: JSON checks, typed access, time text."""
