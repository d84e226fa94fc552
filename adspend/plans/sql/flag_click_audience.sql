SELECT file_path, line_no, IndependentAudienceclickAudience FROM derived
