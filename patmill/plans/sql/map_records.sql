SELECT file_idx, family_pos, patent_pos, u.code, u.code_type, pn
FROM (SELECT file_idx, family_pos, patent_pos, pn, unnest(list_concat(
          list_transform(coalesce(ipcs, []::VARCHAR[]), lambda c: {'code': c, 'code_type': 'IPC'}),
          list_transform(coalesce(cpcs, []::VARCHAR[]), lambda c: {'code': c, 'code_type': 'CPC'}))) AS u
      FROM (SELECT DISTINCT file_idx, family_pos, patent_pos, pn, ipcs, cpcs FROM patent_records))
