"""Column expressions shared by the loads and the reports. All of them run inside the JVM."""
