from tieout.cli import main

raise SystemExit(main())
