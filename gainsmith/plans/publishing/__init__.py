"""Publishing and incremental updates of the dated gains."""
