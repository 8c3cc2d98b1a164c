"""Streaming jobs that update warehouse tables as files arrive.

State is stored in the tables rather than in watermarked streaming state, so late data is never
dropped. Even a row that is years late is handled as a normal correction.
"""
