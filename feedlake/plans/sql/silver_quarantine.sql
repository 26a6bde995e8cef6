-- with: file_faults
SELECT object_key, source, tag, reason FROM file_faults JOIN bronze_files USING (object_key)
