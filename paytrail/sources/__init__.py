"""Sources and sinks: report loaders, file readers, workbook decoding and the history store."""
